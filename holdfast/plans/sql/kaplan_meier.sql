SELECT * EXCLUDE (vip_tier) FROM $survival_curves WHERE vip_tier IS NULL
