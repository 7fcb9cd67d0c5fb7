"""Bronze-to-silver cleaning: validated cleaning expressions and cross-row transformations."""
