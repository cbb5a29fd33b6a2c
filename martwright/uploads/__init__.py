"""Validation of uploaded CSV files of any schema, before they are published.

``files`` is the file listing, with ``file_id``, ``src_folder``, ``arrived_at`` and
``declared_rows``.
``lines`` holds the file contents, with ``file_id``, ``line_no`` and ``line_text``.
"""
