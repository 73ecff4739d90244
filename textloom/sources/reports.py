"""Text report sinks: a ``line`` column written as a text folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from textloom.operators.relational import total_sort
from textloom.storage import replaced


def write_lines(lines: DataFrame, path: str, order_by: Sequence[Column] | None = None,
                single_file: bool = False, mode: str = "error") -> None:
    """Write the ``line`` column of ``lines`` as a text folder.  It is an error
    if ``path`` exists, unless ``mode`` is ``replace``: the folder there then
    makes way for the new one and is kept beside it (see ``storage.replaced``).

    With ``order_by`` the folder is globally ordered: part files hold
    consecutive ranges, so reading them in name order gives the rows in
    order.  ``single_file=True`` writes one ordered file through one task
    and is meant for bounded reports such as top-k lists."""
    out = lines.select("line")
    if order_by is not None:
        ordered = total_sort(lines, order_by) if not single_file else \
            lines.repartition(1).sortWithinPartitions(*order_by)
        out = ordered.select("line")
    elif single_file:
        out = out.coalesce(1)
    if mode == "replace":
        replaced(lines.sparkSession, path, out.write.text)
    elif mode == "error":
        out.write.text(path)
    else:
        raise ValueError("mode must be 'error' or 'replace'")


def write_report(df: DataFrame, path: str, layout: str = "tsv", order_by: Sequence[Column] | None = None,
                 columns: Sequence[str] | None = None, single_file: bool = False, mode: str = "error") -> None:
    """Write a result in one of the report layouts:

    * ``tsv`` -- ``columns`` (default: all) joined by tabs;
    * ``stats`` -- five lines ``Name TAB value`` (Mean, Sum, Min, Max, Var);
    * ``span`` -- ``visitor TAB first last count`` with classic long dates;
    * ``punctuality`` -- ``hour TAB appointmentsCount=..., ...``;
    * ``tags`` -- ``tag TAB solved TAB m1 TAB | TAB unsolved TAB m2``.

    ``order_by`` (for ``tsv``) and the fixed order of ``tags`` write a globally
    sorted folder, whose part files in name order hold the lines, or one file
    with ``single_file``, for bounded results.  ``stats`` is always one file;
    the other layouts write unordered parts.  ``mode`` is that of
    ``write_lines``."""
    from pyspark.sql import functions as F

    from textloom.operators import reports
    if layout == "tsv":
        cols = list(columns or df.columns)
        if order_by is None:
            write_lines(reports.tsv_lines(df, cols), path, mode=mode)
        else:
            write_lines(reports.tsv_lines(df, cols, keep=df.columns), path,
                        order_by=order_by, single_file=single_file, mode=mode)
    elif layout == "stats":
        write_lines(reports.stats_lines(df), path, order_by=[F.col("seq")], single_file=True, mode=mode)
    elif layout == "span":
        write_lines(reports.span_lines(df), path, mode=mode)
    elif layout == "punctuality":
        write_lines(reports.punctuality_lines(df), path, mode=mode)
    elif layout == "tags":
        write_lines(reports.tag_lines(df), path, order_by=[F.col("position")], single_file=single_file, mode=mode)
    else:
        raise ValueError(f"unknown layout {layout!r}")
