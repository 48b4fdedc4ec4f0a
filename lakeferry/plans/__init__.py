"""Job plans, expressed as DataFrames that can be inspected before anything is written."""
