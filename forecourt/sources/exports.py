"""Export results for downstream tools as a plain Parquet folder with an optional external catalog table.

Spark's overwrite mode would clear the target folder before the new write is known to have succeeded. Instead, the
new files are staged first, and the previous export is then archived under ``_replaced``, which readers ignore::

    <folder>/export-part-*.parquet
    <folder>/_export.json           metadata; present only when the export is complete
    <folder>/_replaced/<run>/       files replaced by that run
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.files import Folder, require_plain_path

_PREFIX, _NOTES = "export-", "_export.json"
_TABLE_COMMENT = "Exported by forecourt"


def export(
    rows: DataFrame, location: str, table: str | None = None, **notes: Any
) -> DataFrame:
    """Write ``rows`` to a Parquet folder, optionally register it as a catalog ``table``, and read it back.

    Replaces any previous export and preserves other files. Raises ``ValueError`` for an existing non-export table.
    """
    spark = rows.sparkSession
    run_id = uuid.uuid4().hex[:12]
    folder = Folder(spark, require_plain_path(location))
    staging_dir = f"_draft-{run_id}"
    if table:
        require_replaceable(spark, table)
    rows.write.parquet(folder.path(staging_dir))

    previous_files = [_NOTES] * folder.is_file(_NOTES) + [
        name for name in folder.names(".") if name.startswith(_PREFIX)
    ]
    for name in previous_files:
        folder.move(name, f"_replaced/{run_id}/{name}")
    for name in folder.names(staging_dir):
        folder.move(f"{staging_dir}/{name}", _PREFIX + name)
    folder.create_text(_NOTES, json.dumps(notes, indent=1, default=str))
    folder.discard_draft(staging_dir)

    if table:
        # The table is external, so dropping it removes only the catalog entry, not the data.
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": table})
        spark.catalog.createTable(
            table, folder.qualified, "parquet", rows.schema, _TABLE_COMMENT
        )
    return spark.read.schema(rows.schema).parquet(
        folder.location, pathGlobFilter=f"{_PREFIX}*"
    )


def export_notes(spark: SparkSession, location: str) -> dict[str, Any]:
    """Read the metadata of the latest export in a folder, such as its parameters."""
    return json.loads(Folder(spark, location).read_text(_NOTES))


def require_replaceable(spark: SparkSession, table: str) -> None:
    """Raise ``ValueError`` if ``table`` names an existing table or view that was not created by ``export``."""
    if spark.catalog.tableExists(table):
        existing_table = spark.catalog.getTable(table)
        if (existing_table.tableType, existing_table.description) != (
            "EXTERNAL",
            _TABLE_COMMENT,
        ):
            raise ValueError(f"{table} exists and is not an earlier export")
