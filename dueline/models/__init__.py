"""Statistical models of resolution times, priorities, analysts and intake."""
