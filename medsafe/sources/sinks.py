"""Writing result tables: headered CSV for people, Parquet between jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_tables(tables: dict[str, DataFrame], out_dir: str, fmt: str = "csv") -> dict[str, str]:
    """Write each table to ``<out_dir>/<name>``; CSV gets a header row and no index column.

    Nested columns (arrays, structs, maps) are written as JSON text in CSV.
    Returns the folder of each table.
    """
    paths = {}
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        if fmt == "csv":
            flat = df.select(*[
                F.to_json(F.col(f.name)).alias(f.name)
                if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)) else F.col(f.name)
                for f in df.schema.fields
            ])
            flat.write.mode("overwrite").options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
        elif fmt == "parquet":
            df.write.mode("overwrite").parquet(path)
        elif fmt == "json":
            df.write.mode("overwrite").json(path)
        else:
            raise ValueError(f"unknown format {fmt!r}")
        paths[name] = path
    return paths
