"""Well production data models and analyses, built from the operators."""
