"""Column names and table layouts of the survey model."""

from __future__ import annotations

# The eight questions, in questionnaire order: (export score column,
# export comment column, model score column, model comment column).
QUESTIONS = [
    ("interesse_no_cargo", "comentarios_interesse_no_cargo", "position_interest", "position_interest_comment"),
    ("contribuicao", "comentarios_contribuicao", "contribution", "contribution_comment"),
    ("aprendizado_e_desenvolvimento", "comentarios_aprendizado_e_desenvolvimento", "learning_development",
     "learning_development_comment"),
    ("feedback", "comentarios_feedback", "feedback_score", "feedback_comment"),
    ("interacao_com_gestor", "comentarios_interacao_com_gestor", "manager_interaction", "manager_interaction_comment"),
    ("clareza_sobre_possibilidades_de_carreira", "comentarios_clareza_sobre_possibilidades_de_carreira",
     "career_clarity", "career_clarity_comment"),
    ("expectativa_de_permanencia", "comentarios_expectativa_de_permanencia", "permanence_expectation",
     "permanence_expectation_comment"),
    ("enps", "aberta_enps", "enps_score", "enps_comment"),
]

SCORE_COLUMNS = [q[2] for q in QUESTIONS]
COMMENT_COLUMNS = [q[3] for q in QUESTIONS]

# Export identity and profile columns and their model names; celular is dropped.
PROFILE_COLUMNS = [
    ("nome", "name"),
    ("email", "email"),
    ("email_corporativo", "corporate_email"),
    ("area", "department"),
    ("cargo", "position"),
    ("funcao", "role"),
    ("localidade", "location"),
    ("tempo_de_empresa", "company_tenure"),
    ("genero", "gender"),
    ("geracao", "generation"),
]

ORG_LEVELS = ["n0_empresa", "n1_diretoria", "n2_gerencia", "n3_coordenacao", "n4_area"]

# The four dimensions: (dimension, export column after mapping, table, value column, employee key).
DIMENSIONS = [
    ("department", "department", "departments", "name", "department_id"),
    ("position", "position", "positions", "title", "position_id"),
    ("location", "location", "locations", "name", "location_id"),
]

SURVEY_TABLES = ["departments", "positions", "locations", "organizational_units", "employees", "feedback_responses"]

EMPLOYEE_COLUMNS = [
    "id", "name", "email", "corporate_email", "department_id", "position_id", "role", "location_id",
    "company_tenure", "gender", "generation", "org_unit_id",
]

RESPONSE_COLUMNS = ["id", "employee_id", "response_date", *SCORE_COLUMNS, *COMMENT_COLUMNS, "created_at"]

SENTIMENT_LABELS = ["positive", "neutral", "negative"]

# Default risk weight per company-tenure band, newest hires riskiest.
DEFAULT_TENURE_WEIGHTS = {
    "menos de 1 ano": 1.0,
    "entre 1 e 2 anos": 0.8,
    "entre 2 e 5 anos": 0.6,
    "mais de 5 anos": 0.4,
}

# Default weights of the five risk components in the overall risk.
DEFAULT_RISK_WEIGHTS = {
    "sentiment_risk": 0.3,
    "confidence_risk": 0.2,
    "volatility_risk": 0.2,
    "engagement_risk": 0.15,
    "tenure_risk": 0.15,
}
