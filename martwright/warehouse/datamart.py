"""Catalog names and storage locations for datamarts and their tables.

A datamart is a database plus a root folder with one subfolder per table::

    <root>/<table>/               the table's Parquet files
    <root>/<table>/_versions/     or one version folder per refresh, when files must not be moved
    <root>/.staging/              files from in-progress writes
    <root>/.history/<table>/      the table's change journal and backups of replaced files
    <root>/.checkpoints/<table>/  checkpoints of the stream that maintains the table

A table's location does not depend on its database, so give each database its own root.
"""

import re
import uuid
from dataclasses import dataclass

from martwright.functions.names import validate_name, quote_name

# Bare bucket names default to the S3A connector.
BUCKET_SCHEME = "s3a://"
VERSIONS, HISTORY = "_versions", ".history"

_URI_PREFIX_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*:/{1,3}|/")


def build_storage_uri(bucket: str, folder: str) -> str:
    """Build the URI of a folder in a bucket, removing redundant slashes.

    ``bucket`` may be an S3 bucket name, a URI or an absolute path.
    """
    if not (bucket.strip() and folder.strip()):
        raise ValueError("Neither the bucket nor the datamart folder may be blank")
    match = _URI_PREFIX_PATTERN.match(bucket)
    prefix, path = (
        (match.group(), bucket[match.end() :]) if match else (BUCKET_SCHEME, bucket)
    )
    return prefix + "/".join(part for part in f"{path}/{folder}".split("/") if part)


def generate_unique_name(prefix: str) -> str:
    """Generate a unique name by appending a random suffix to ``prefix``."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Table:
    """A table named ``database.name`` and stored under ``root/name``."""

    database: str
    name: str
    root: str

    def __post_init__(self) -> None:
        validate_name(self.database, "database")
        validate_name(self.name, "table")
        if not self.root.strip():
            raise ValueError("A table needs a root folder")

    def __str__(self) -> str:
        return f"{self.database}.{self.name}"

    @property
    def sql_name(self) -> str:
        """The qualified name, quoted for SQL."""
        return f"{quote_name(self.database)}.{quote_name(self.name)}"

    @property
    def location(self) -> str:
        """The folder for the table's data files."""
        return self._below_root(self.name)

    @property
    def versions_folder(self) -> str:
        """The folder for table versions, which is ignored when reading the table's own folder."""
        return f"{self.location}/{VERSIONS}"

    @property
    def staging_folder(self) -> str:
        """The folder for staged files, on the table's filesystem so they can be moved in."""
        return self._below_root(".staging")

    @property
    def history_folder(self) -> str:
        """The folder for the change journal and backups of replaced files."""
        return self._below_root(f"{HISTORY}/{self.name}")

    @property
    def checkpoint_folder(self) -> str:
        """The checkpoint location for a stream that writes to the table."""
        return self._below_root(f".checkpoints/{self.name}")

    def companion(self, suffix: str) -> "Table":
        """Return a reference to the table ``<name>_<suffix>`` in the same datamart."""
        return Table(self.database, f"{self.name}_{suffix}", self.root)

    def _below_root(self, path: str) -> str:
        return f"{self.root.rstrip('/')}/{path}"


@dataclass(frozen=True)
class Datamart:
    """A database and the root folder that holds its tables."""

    database: str
    root: str

    def table(self, name: str) -> Table:
        """Return a reference to the named table, which need not exist yet."""
        return Table(self.database, name, self.root)
