"""The two daily outputs, and the jobs that build, publish, backfill and merge them."""
