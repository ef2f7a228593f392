"""Column -> Column functions shared by batch and streaming jobs (all built-in Spark SQL)."""

from postlake.functions.media import media_code
from postlake.functions.tags import tag_count, tag_split

__all__ = ["media_code", "tag_count", "tag_split"]
