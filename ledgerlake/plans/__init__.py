"""Domain jobs.  Every job takes ``(spark, base)`` -- the folder holding the
warehouse tables -- plus keyword parameters, and returns a DataFrame."""
