"""Jobs that prepare web-scale text for training language models.

Every operator takes a DataFrame with an id column and a text column (or urls) and
returns a new DataFrame; ``jobs`` applies them to the ``documents`` and ``pages``
tables. Nothing else in the package imports this subpackage.
"""
