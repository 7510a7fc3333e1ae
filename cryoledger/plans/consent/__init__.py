"""Patient consent history, consent rates and compliance checks."""
