"""Column expressions for parsing email addresses and shop URIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import get, regexp_extract, split, substring_index, when

# URI patterns for product pages and for department pages (gender, category and brand).
PRODUCT_PAGE_PATTERN = r"^/product/([0-9]+)"
DEPARTMENT_PAGE_PATTERN = r"^/department/[^/]+/category/[^/]+/brand/[^/]"


def email_local(email: Column) -> Column:
    """Return the text before the first @, or the whole address if there is no @."""
    return substring_index(email, "@", 1)


def email_domain(email: Column) -> Column:
    """Return the text after the first @ and before any second @, or null if there is no @."""
    return get(split(email, "@"), 1)


def parse_page_uri(uri: Column) -> dict[str, Column]:
    """Extract page attributes from a URI. Each is empty for other page types, null for a null URI."""
    # Cheap byte-wise prefix checks let most rows skip regex evaluation.
    is_product = uri.startswith("/product/")
    is_department = uri.startswith("/department/") & uri.rlike(DEPARTMENT_PAGE_PATTERN)

    def value_or_empty(condition: Column, value: Column) -> Column:
        return when(condition, value).when(uri.isNotNull(), "")

    def get_path_segment(position: int) -> Column:
        return substring_index(substring_index(uri, "/", position + 1), "/", -1)

    return {
        "viewed_product_id": value_or_empty(
            is_product, regexp_extract(uri, PRODUCT_PAGE_PATTERN, 1)
        ),
        "viewed_department_gender": value_or_empty(is_department, get_path_segment(2)),
        "viewed_category": value_or_empty(is_department, get_path_segment(4)),
        "viewed_brand": value_or_empty(is_department, get_path_segment(6)),
    }
