"""Column expressions for money, dates, fixed-width text and banking identifiers."""
