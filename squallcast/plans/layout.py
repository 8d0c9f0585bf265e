"""Job output paths, relative to the output directory."""

PROCESSED = "processed"
EXPORT = "processed.csv"
PREVIEW = "preview"
REFRESHED = "refreshed"
MERGED = "merged"
REJECTED_FILES = "quarantine/files"
REJECTED_ROWS = "quarantine/rows"
UNMATCHED_SITUATIONS = "quarantine/situations"
LEADERBOARD = "leaderboard"
CLASS_REPORTS = "class_reports"
MODEL = "model"
STATION_MODELS = "station_models"
STATION_LEADERBOARDS = "station_leaderboards"
STATION_BEST_MODELS = "station_winners"
LABEL_THRESHOLDS = "baseline/label_thresholds"
PROFILES = "baseline/profiles"
RECENT_ROWS = "baseline/recent_rows"
SCORED = "scored"
REPORTS = "reports"
FILE_DATES = "reports/file_dates"
UNMONITORED = "reports/unmonitored_stations"
LIVE_VERDICTS = "reports/live_verdicts"
YEARLY_SKILL = "reports/next_day_skill"
ALERTS = "alerts"
STREAMS = "streams"
