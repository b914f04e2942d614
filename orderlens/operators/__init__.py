"""Reusable DataFrame transforms built from Spark's own operators."""

from orderlens.operators.rank import top_k, top_k_per_group
from orderlens.operators.versions import latest_per_key
from orderlens.operators.lines import split_lines
from orderlens.operators.profile import null_profile

__all__ = ["top_k", "top_k_per_group", "latest_per_key",
           "split_lines", "null_profile"]
