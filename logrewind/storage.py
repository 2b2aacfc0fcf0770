"""Files on shared storage, opened inside tasks.

Spark reads and writes tables itself; archive objects are written and listed through
``pyarrow.fs``, which takes the same URIs as Spark but for the scheme of S3.
"""

from __future__ import annotations

from pyarrow import fs

S3_SCHEMES = ("s3a://", "s3n://")


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if uri.startswith(S3_SCHEMES):
        uri = f"s3://{uri.partition('://')[2]}"
    if uri.startswith("file:"):
        # Hadoop writes file:/path where others write file:///path.
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    system, path = fs.FileSystem.from_uri(uri)
    return system, path.rstrip("/")


def write_file(system: fs.FileSystem, path: str, content: bytes) -> None:
    """Write a whole file, with the folders above it."""
    system.create_dir(path.rpartition("/")[0], recursive=True)
    with system.open_output_stream(path, compression=None) as out:
        out.write(content)


def read_file(system: fs.FileSystem, path: str) -> bytes:
    with system.open_input_stream(path, compression=None) as source:
        return source.read()
