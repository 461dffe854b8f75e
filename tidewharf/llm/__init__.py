"""Text corpus preprocessing for language model training.

A corpus is a DataFrame with a bigint `doc_id` column and a `text` column. Row-wise operators pass
other columns through, overwriting any that share a name with an output column. Operators that
compare rows ignore all columns they do not explicitly reference.
"""
