"""Tree-based health category classifiers: training, model selection, persistence, scoring and explanation."""
