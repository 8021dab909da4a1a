SELECT * FROM generation_raw
QUALIFY row_number() OVER (
    PARTITION BY datetime, production_type, bidding_zone
    ORDER BY ingested_at DESC, actual_generation_mw DESC NULLS LAST
) = 1
