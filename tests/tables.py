"""Small tables that tests write themselves, in the declared schemas."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyrx.sources.tables import SCHEMAS


def write_table(root, name, rows, files=None):
    """``<root>/<name>.parquet`` with ``rows`` (dicts; missing columns are null): one file, or a folder of ``files`` files."""
    schema, path = to_arrow_schema(SCHEMAS.get(name, SCHEMAS["claims"])), root / f"{name}.parquet"
    if files is None:
        pq.write_table(pa.Table.from_pylist(rows, schema), path)
        return
    path.mkdir()
    for number in range(files):
        pq.write_table(pa.Table.from_pylist(rows[number::files], schema), path / f"part-{number}.parquet")
