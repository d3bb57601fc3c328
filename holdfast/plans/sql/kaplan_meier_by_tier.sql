SELECT * FROM $survival_curves WHERE vip_tier IS NOT NULL
