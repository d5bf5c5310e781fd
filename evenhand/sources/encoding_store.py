"""Save and load a feature encoding alongside its dataset or models."""

from __future__ import annotations

from evenhand.operators.encoding import Encoding
from evenhand.operators.sparse_encoding import SparseEncoding
from evenhand.sources.versions import Draft, Version


def write_encoding(draft: Draft, encoding: Encoding | SparseEncoding) -> None:
    """Write the encoding to the draft's metadata. A sparse encoding's entries go to the ``encoding`` table."""
    draft.notes["encoding"] = encoding.to_notes()
    if isinstance(encoding, SparseEncoding):
        draft.write({"encoding": encoding.entries})


def read_encoding(version: Version) -> Encoding | SparseEncoding:
    metadata = version.notes["encoding"]
    if "parts" in metadata:
        return SparseEncoding.from_notes(metadata, version.table("encoding"))
    return Encoding.from_notes(metadata)
