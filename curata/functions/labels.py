"""Label constants shared by the jobs, their tests and their SQL checks."""

from __future__ import annotations

# Demand classes, in the order the classifier tests them.
SMOOTH = "Smooth"
INTERMITTENT = "Intermittent"
ERRATIC = "Erratic"
LUMPY = "Lumpy"
DEMAND_CLASSES = (SMOOTH, INTERMITTENT, ERRATIC, LUMPY)

# Interval buckets, shortest first. The first uses U+2264 (less-than or equal);
# the middle two use U+2011 (non-breaking hyphen), not the ASCII hyphen-minus.
BUCKET_30 = "≤30 days"
BUCKET_90 = "31‑90 days"
BUCKET_180 = "91‑180 days"
BUCKET_OVER = ">180 days"
INTERVAL_BUCKETS = (BUCKET_30, BUCKET_90, BUCKET_180, BUCKET_OVER)

# Older spellings written by earlier loads, mapped to the current labels.
LEGACY_BUCKETS = {
    "<=30 days": BUCKET_30,
    "31-90 days": BUCKET_90,
    "91-180 days": BUCKET_180,
}
