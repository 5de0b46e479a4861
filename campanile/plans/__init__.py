"""End-to-end jobs over named tables: exams, catalogue, posts, schedule, reviews, models."""
