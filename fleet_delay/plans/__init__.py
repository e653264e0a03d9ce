"""End-to-end jobs over a data directory of timetable and ping tables."""
