"""Machine learning models trained on job postings to complement the rule-based logic."""
