"""Text helpers for titles, messages, label lists and repository names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest kept commit message and title, in Unicode code points.
MESSAGE_MAX_CHARS = 500
TITLE_MAX_CHARS = 300
# Separator between label names when a label list is stored as text.
LABEL_SEPARATOR = ", "


def head_code_points(text: Column, n: int) -> Column:
    """The first ``n`` code points of the text, kept byte for byte; '' when
    NULL.  Spark counts UTF-8 characters, so an emoji is one code point."""
    return F.substring(F.coalesce(text, F.lit("")), 1, n)


def join_label_names(labels: Column) -> Column:
    """Label names in their order joined by ', '; '' when the list is NULL or
    empty.  Case and white space are kept."""
    names = F.transform(labels, lambda lab: lab.getField("name"))
    return F.coalesce(F.array_join(names, LABEL_SEPARATOR), F.lit(""))


def split_labels(labels_text: Column) -> Column:
    """A stored label list split back at every ', ', empty parts dropped."""
    parts = F.split(F.coalesce(labels_text, F.lit("")), LABEL_SEPARATOR, -1)
    return F.filter(parts, lambda p: p != F.lit(""))


def repo_short_name(repo: Column) -> Column:
    """The text after the first '/' of ``owner/name``."""
    return F.substring(repo, F.instr(repo, "/") + 1, F.lit(1 << 30))
