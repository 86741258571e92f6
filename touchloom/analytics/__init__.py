"""Reports, audits and ML models for activities, touchpoints, feedback and lookups."""
