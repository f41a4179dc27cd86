"""Operators that turn raw documents into training data for language models.

Documents are a DataFrame with an integer `doc_id` and a string `text`. Row-wise operators add
columns to their input, replacing any with the same name, and require no shuffle. All other
operators read only those two columns. `queries` applies each operator to a directory of tables.
"""
