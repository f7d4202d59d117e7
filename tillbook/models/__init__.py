"""Models trained on transactions: fraud scoring, forecasting and merchant segmentation."""
