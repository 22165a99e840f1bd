"""Data quality checks for issues that lenient processing rules hide: dropped rows, double counting and late changes."""
