"""End-to-end jobs: compile, replay, refresh, exports, and the report queries built on them."""
