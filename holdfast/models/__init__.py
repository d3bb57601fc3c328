"""Machine learning components: preprocessing, classifiers and model explanations.

Each step is fitted on training data only via `fit`, and can then be applied to any other data.
"""
