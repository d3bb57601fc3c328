-- The scores whose prediction and outcome are both known.
SELECT * FROM $scores WHERE actual IS NOT NULL AND predicted IS NOT NULL
