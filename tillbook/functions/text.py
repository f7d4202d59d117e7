"""Fixed-width text formatting. Widths are in code points, and `str` arguments are literals."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

PAGE_WIDTH = 80


def concat_fields(*fields: Column | str) -> Column:
    """Concatenate fields without a separator, skipping nulls."""
    return F.concat_ws("", *(F.lit(field) for field in fields))


def align_left(text: Column | str, width: int, *, fill_null: bool = False) -> Column:
    """Right-pad with spaces or truncate to `width`. Preserve nulls unless `fill_null` is set."""
    return F.rpad(concat_fields(text) if fill_null else F.lit(text), width, " ")


def align_right(text: Column | str, width: int, *, fill_null: bool = False) -> Column:
    """Left-pad with spaces or truncate to `width`. Preserve nulls unless `fill_null` is set."""
    return F.lpad(concat_fields(text) if fill_null else F.lit(text), width, " ")


def zero_pad(number: Column, width: int) -> Column:
    """Left-pad a number with zeros or truncate it to `width`."""
    return F.lpad(number.cast("string"), width, "0")


def zero_pad_or_fail(number: Column, width: int, field_name: str) -> Column:
    """Left-pad a number with zeros to `width`, failing the job on overflow."""
    text = number.cast("string")
    overflow = F.raise_error(
        concat_fields(f"{field_name} ", text, f" does not fit {width} digits")
    )
    return F.when(F.length(text) > width, overflow).otherwise(zero_pad(text, width))


def center_text(text: Column | str, width: int = PAGE_WIDTH) -> Column:
    """Center text between equal margins, each half the remaining width rounded down."""
    text = F.lit(text)
    margin = F.repeat(F.lit(" "), F.floor((width - F.length(text)) / 2).cast("int"))
    return F.concat(margin, text, margin)


def is_digits(text: Column, *lengths: int) -> Column:
    """Check that text is all ASCII digits and its length is in `lengths`. Return false for null."""
    pattern = "|".join(f"[0-9]{{{length}}}" for length in lengths)
    return text.isNotNull() & text.rlike(rf"\A(?:{pattern})\z")


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)
