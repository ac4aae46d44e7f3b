"""Jobs for ship passenger lists: mean age reports, a JSON export and a survival model."""
