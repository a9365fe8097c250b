"""Scalar column helpers."""

from tourneycast.functions.columns import (
    CHAMPION_ORDINAL, ERA_UPPER_EDGES, IN_SCOPE_GENDER, IN_SCOPE_YEARS,
    RUNNER_UP_ORDINAL, STAGE_LABELS, STAGE_ORDINALS, count_round, debut_flag,
    edition_year, era_bin, guarded_rate, is_extra_time, recency_blend, row_id,
    safe_divide, stage_label, stage_ordinal,
)
