"""Writers: topic publishing and keyed upserts of result tables."""
