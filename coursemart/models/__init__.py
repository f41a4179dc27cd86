"""Models for scoring, segmentation, forecasting and recommendations."""

from coursemart.models.anomalies import unusual_accounts
from coursemart.models.categories import course_category_suggestion
from coursemart.models.dropout import dropout_risk
from coursemart.models.forecast import course_activity_forecast
from coursemart.models.recommendations import course_recommendations
from coursemart.models.segments import learner_segments

__all__ = [
    "course_activity_forecast",
    "course_category_suggestion",
    "course_recommendations",
    "dropout_risk",
    "learner_segments",
    "unusual_accounts",
]
