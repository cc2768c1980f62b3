"""Text corpus preparation for language model training. The rest of the library does not depend on it.

Documents are rows with an integer `doc_id` and a `text` column. Operators that compute metrics return
their own output columns and ignore all others; operators that filter or rewrite documents pass other
columns through unchanged, regardless of their names.
"""
