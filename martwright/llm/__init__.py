"""Prepare a text corpus for training language models.

The operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. Unless
documented otherwise, they all handle edge cases the same way:

- Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
- Texts are never truncated. A task needs about 50 bytes of memory per byte of its longest text.
- Every input row gets its own result, including duplicates and rows without an id.
- Empty input produces empty output.
- Other columns pass through, but are overwritten if a result column has the same name.
"""
