"""Output paths, relative to a job's output directory."""

RAW_STORE = "raw"

RECEIPTS = "tables/receipts"
CUSTOMER_FEATURES = "tables/customer_features"
CUTOFF = "tables/cutoff.json"
TIERED_FEATURES = "tables/tiered_features"
TRAIN_COHORT = "tables/train"
TEST_COHORT = "tables/test"
EXCLUDED_ROWS = "tables/set_aside"
SPLIT_DESIGN = "tables/split_design"
VALIDATION_PREDICTIONS = "tables/validation_predictions"
VALIDATION_REASONS = "tables/validation_reasons"
LEADERBOARD = "tables/leaderboard"
AUDIENCE = "tables/audience"
REQUESTS = "tables/requests"
LIFETIME_STORE = "tables/lifetime_store"
FEATURE_STORE = "tables/feature_store"
VALUE_FORECAST = "tables/value_forecast"

MODELS = "models"
BUNDLE = "models/bundle"
CALIBRATED_SCORER = "models/calibrated_scorer"
SEGMENT_RULES = "models/segments"

AUDIT_REPORT = "reports/data_audit.md"
FEATURE_REPORT = "reports/customer_features.md"
DATASET_REPORT = "reports/modeling_dataset.md"
COMPARISON_REPORT = "reports/model_comparison.md"
PROMOTION_REPORT = "reports/promotion.md"
EXAMPLE_REPORT = "reports/example_explanations.md"
SWEEP_REPORT = "reports/budget_sweep.md"
CONTACT_REPORT = "reports/contact_list.md"
FORECAST_REPORT = "reports/value_forecast.md"
SEGMENT_REPORT = "reports/uplift_segments.md"

IMPORTANCE_CSV = "exports/feature_importance"
SWEEP_CSV = "exports/budget_sweep"
CONTACT_CSV = "exports/contact_list"
PREDICTIONS_CSV = "exports/predictions"

STREAMS = "streams"
PROGRESS = "progress"
