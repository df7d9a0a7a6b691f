"""Jobs that prepare large text corpora for training language models.

Every operator takes a DataFrame and the names of its id and text columns and
returns a new DataFrame with its own columns; other columns of the input are
never read, so their names cannot clash. A null text counts as an empty one.
"""
