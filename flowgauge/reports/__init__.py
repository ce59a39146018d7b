"""Reports on speed, flow, reviews, sprints and quality, written as DataFrame transformations."""
