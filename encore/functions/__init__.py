"""Column-level building blocks: parsing, JSON fields, scores and ranking.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none runs Python per row.
"""
from encore.functions.json_fields import profile_fields, song_detail_object, year_from_text
from encore.functions.ranking import top_k_per_group

__all__ = [
     "profile_fields", "song_detail_object",
    "year_from_text", "top_k_per_group",
]
