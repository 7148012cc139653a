"""Store maintenance: setup, teardown, cleaning and merging corrections.

Every rewrite is staged alongside the live data and committed atomically, so an interrupted job
loses no data.
"""
