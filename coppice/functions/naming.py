"""String rules for file names and plant codes, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def survey_key(file_name: Column | str) -> Column:
    """Output prefix of a delivered file.

    Trim surrounding white space, drop any directory part and the last extension, then remove
    one trailing ``_chm`` in any letter case: ``a_chm_b_CHM.tif`` gives ``a_chm_b``.
    """
    name = F.regexp_replace(_col(file_name), r"^\s+|\s+$", "")
    name = F.regexp_replace(name, r"^.*[/\\]", "")
    name = F.regexp_replace(name, r"\.[^.]*$", "")
    return F.regexp_replace(name, r"(?i)_chm$", "")


def normalised_plant_code(code: Column | str) -> Column:
    """Plant code for matching: trimmed, the multiplication sign read as ``x``, upper case."""
    trimmed = F.regexp_replace(_col(code), r"^\s+|\s+$", "")
    return F.upper(F.replace(trimmed, F.lit("×"), F.lit("x")))
