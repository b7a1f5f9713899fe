"""Table models, reports, profiles and checks as DataFrame -> DataFrame functions."""
