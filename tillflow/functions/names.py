"""Product name normalization, for matching different spellings of the same product."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, regexp_replace

from tillflow.functions.columns import ColumnOrName


def normalize_name(name: ColumnOrName) -> Column:
    """Normalize a name to Unicode NFC, collapse and trim whitespace, and convert it to lowercase.

    Spark has no built-in Unicode normalization, so this uses a pandas UDF. Deduplicate names before applying it.
    """

    # Nested so that it is pickled by value and executors need only pandas to run it.
    @pandas_udf("string")
    def normalize(names: pd.Series) -> pd.Series:
        collapsed = names.str.normalize("NFC").str.replace(
            "[ \t\r\n\N{NO-BREAK SPACE}]+", " ", regex=True
        )
        return collapsed.str.strip(" ").str.lower()

    return normalize(name)


def product_family(name: ColumnOrName) -> Column:
    """Normalize a name and strip trailing words that contain a digit, such as sizes and model codes."""
    return regexp_replace(normalize_name(name), r"(?: [^ 0-9]*+[0-9][^ ]*+)++\z", "")
