"""textloom: batch and streaming analytics over text lines, link graphs,
visitor logs and question/answer dumps, written as Spark DataFrame jobs.

Layout:

* ``sources``   -- readers that turn raw text lines into typed DataFrames
                   (titles, adjacency lists, visitor logs, post dumps) and
                   writers for the plain-text report layouts.
* ``functions`` -- column expressions shared by the readers and operators
                   (tokenizing, lenient time parsing, report number formats).
* ``operators`` -- DataFrame-in, DataFrame-out transformations.
* ``plans``     -- whole queries over a folder of tables, and the report
                   jobs that read input paths and write output folders.
* ``streaming`` -- Structured Streaming versions of the running counts.
"""

__version__ = "0.1.0"
