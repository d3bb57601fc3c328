-- One row per model and user that has a probability.
SELECT DISTINCT * FROM model_scores WHERE probability IS NOT NULL
