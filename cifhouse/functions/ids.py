"""SQL expressions for normalizing entry ids and mapping them to and from archive paths."""

ARCHIVE_SUFFIX = ".cif.gz"


def normalize_id(entry_id: str) -> str:
    """Normalize an id to the upper-case key used by the registry and the bronze tables."""
    return f"upper({entry_id})"


def trim_id(line: str) -> str:
    """Strip trailing Unicode whitespace from a line, preserving leading whitespace."""
    return rf"regexp_replace({line}, r'(?U)(?<!\s)\s++\z', '')"


def archive_path(entry_id: str) -> str:
    """The path of an entry's file below the archive root: `7QX2M` gives `qx/7qx2m.cif.gz`."""
    return f"concat(substring(lower({entry_id}), 2, 2), '/', lower({entry_id}), '{ARCHIVE_SUFFIX}')"


def is_archive_file(path: str) -> str:
    """Check whether a path matches the expected archive path for its file name."""
    return f"({archive_path(_stem(path))} = {path})"


def entry_of_path(path: str) -> str:
    """Extract the normalized entry id from a path, or null if the path does not match the archive layout."""
    entry_id = normalize_id(_stem(path))
    return f"CASE WHEN {archive_path(entry_id)} = {path} THEN {entry_id} END"


def _stem(path: str) -> str:
    return f"substring_index(left({path}, length({path}) - {len(ARCHIVE_SUFFIX)}), '/', -1)"
