"""Whole queries over a folder of line tables, and the report jobs.

Every query function takes ``(spark, tables_dir)``: ``tables_dir`` holds one
Parquet table per raw input (``title_lines``, ``stop_words``,
``delimiter_set``, ``link_lines``, ``league_lines``, ``visit_lines``,
``post_lines``), each storing one text line per row.
"""
