"""Column expressions for page URLs and node ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract

from offerloom.functions.text import lower_ascii


def host_of(url: Column) -> Column:
    """Extract the lowercase host, which identifies the shop, or '' if the URL has no ``://``."""
    return lower_ascii(regexp_extract(url, "://([^/:?#]*)", 1))


def is_blank_node(node_id: Column) -> Column:
    """Check whether a node id has the expected blank node format: ``_:`` followed by a label."""
    return node_id.startswith("_:")


def is_url_style(node_id: Column) -> Column:
    """Check whether a node id is a URL in angle brackets, a known defect in crawled offers."""
    return node_id.startswith("<http://") | node_id.startswith("<https://")
