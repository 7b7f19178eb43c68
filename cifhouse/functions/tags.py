"""SQL expressions that split a tag such as `_entity.formula_weight` into its category and column name."""


def tag_category(tag: str) -> str:
    """Extract the category, which is the part between the leading underscore and the first dot."""
    return f"substring(substring_index({tag}, '.', 1), 2)"


def tag_column(tag: str) -> str:
    """Extract the column name: `_a.b.c` maps to `b_c`, and a tag without a dot maps to the empty string."""
    return f"replace(substring({tag}, length(substring_index({tag}, '.', 1)) + 2), '.', '_')"
