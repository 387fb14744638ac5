"""Label and text validation that splits rows instead of failing on the first bad one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinari.functions.labels import VALID_SENTIMENTS
from opinari.functions.text import strip_text

VALID, NULL_LABEL, UNKNOWN_LABEL = "valid", "null_label", "unknown_label"


def validate_labels(df: DataFrame, label_col: str = "etiqueta",
                    labels: Sequence[str] = VALID_SENTIMENTS, strict: bool = False) -> DataFrame:
    """Add ``label`` (lower-cased when valid, else null) and ``status``.

    A label is valid when its lower-cased form equals one of ``labels`` exactly;
    there is no trimming. ``status`` is ``valid``, ``null_label`` or ``unknown_label``.
    In strict mode the job fails on the first rejected row.
    """
    raw = F.col(label_col)
    lowered = F.lower(raw)
    status = (F.when(raw.isNull(), F.lit(NULL_LABEL))
               .when(lowered.isin(list(labels)), F.lit(VALID))
               .otherwise(F.lit(UNKNOWN_LABEL)))
    if strict:
        status = F.when(status == VALID, status).otherwise(
            F.raise_error(F.concat(F.lit("rejected label: "), F.coalesce(raw, F.lit("null")))).cast("string"))
    return df.withColumns({"label": F.when(status == VALID, lowered), "status": status})


def split_by_status(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows) of a :func:`validate_labels` result."""
    ok = F.col("status") == VALID
    return validated.filter(ok), validated.filter(~ok)


def require_text(df: DataFrame, text_col: str = "text", strip: bool = True,
                 out_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rows into (accepted, rejected) by whether the text is non-blank.

    With ``strip`` the text is first stripped of Unicode white space at both ends,
    and the stripped text is written to ``out_col`` (default: ``text_col``).
    Rejected rows get ``reason`` = ``null_text`` or ``blank_text``.
    """
    text = F.col(text_col)
    value = strip_text(text) if strip else text
    staged = df.withColumn(out_col or text_col, value)
    value = F.col(out_col or text_col)
    accepted = staged.filter(value.isNotNull() & (F.length(value) > 0))
    rejected = (df.filter(text.isNull() | (F.length(strip_text(text) if strip else text) == 0))
                  .withColumn("reason", F.when(text.isNull(), F.lit("null_text")).otherwise(F.lit("blank_text"))))
    return accepted, rejected
