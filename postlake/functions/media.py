"""Short media code of a post's ``is_image_or_video`` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replacements applied in this order, every occurrence, case-sensitively.
MEDIA_REPLACEMENTS = [("image", "i"), ("video", "v")]


def media_code(c: Column | str) -> Column:
    """Replace every 'image' with 'i', then every 'video' with 'v'.

    Substring replacement, not a lookup: 'multi-video' becomes 'multi-v',
    'Image' stays, and 'vimagedeo' becomes 'v' (the first step makes 'video').
    """
    out = F.col(c) if isinstance(c, str) else c
    for old, new in MEDIA_REPLACEMENTS:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out
