"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, an operator preserves all input rows and columns, and an output
column replaces an input column of the same name. Ids are integers. Null text is treated as empty,
text is never truncated, and empty input produces empty output.
"""
