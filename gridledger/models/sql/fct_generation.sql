-- uses: stg_generation
SELECT stg_generation.*, zone_name, display_name, is_renewable
FROM stg_generation
LEFT JOIN bidding_zones ON bidding_zone = bidding_zone_id
LEFT JOIN production_types USING (production_type)
