"""Data quality checks for rows dropped or values nulled during cleaning, and for rows lost in report joins."""
