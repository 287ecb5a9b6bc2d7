"""Write each series as one text file, from its task to a directory mounted on every executor."""

import re
import uuid
from pathlib import Path

import pyarrow as pa

_ESCAPED = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _partition_dir_name(column: str, value: str | None) -> str:
    """Return the Hive-style directory name that Spark's partition discovery can parse."""
    escaped = _ESCAPED.sub(lambda match: f"%{ord(match[0]):02X}", value or _NO_VALUE)
    return f"{column}={escaped}"


def write_lines(
    days: pa.Table, root: str, key: dict[str, str | None], header: str
) -> pa.Table:
    """Write the header and each day's `line` in date order, and return the number of days.

    The file is atomically renamed to a fixed name, so task retries are idempotent.
    """
    output_dir = Path(
        root, *[_partition_dir_name(column, value) for column, value in key.items()]
    )
    output_dir.mkdir(parents=True, exist_ok=True)
    lines = days.sort_by("date")["line"].to_numpy()
    temp_path = output_dir / f".{uuid.uuid4().hex}.draft"
    temp_path.write_bytes("\n".join([header, *lines, ""]).encode())
    temp_path.replace(output_dir / "part-00000.csv")
    return pa.table({"n_days": [days.num_rows]})
