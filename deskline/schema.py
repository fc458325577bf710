"""Ticket layout, value domains and the fixed settings shared by every job."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 18 ticket fields, in table order.
TICKET_FIELDS = [
    "number",
    "sys_created_on",
    "contact_type",
    "priority",
    "short_description",
    "service_offering",
    "state",
    "close_code",
    "close_notes",
    "assigned_to",
    "category",
    "subcategory",
    "impact",
    "urgency",
    "resolution_time_hours",
    "affected_customers",
    "financial_impact",
    "regulatory_risk",
]

MEASURE_FIELDS = ["resolution_time_hours", "affected_customers", "financial_impact"]
TEXT_FIELDS = [f for f in TICKET_FIELDS if f not in MEASURE_FIELDS and f != "sys_created_on"]

# Typed layout of a clean ticket.
CLEAN_TICKET_SCHEMA = StructType(
    [
        StructField(f, TimestampType(), True)
        if f == "sys_created_on"
        else StructField(f, DoubleType(), True)
        if f in ("resolution_time_hours", "financial_impact")
        else StructField(f, IntegerType(), True)
        if f == "affected_customers"
        else StructField(f, StringType(), True)
        for f in TICKET_FIELDS
    ]
)

# Raw layout: every field as text, as exports and workbooks deliver them.
RAW_TICKET_SCHEMA = StructType([StructField(f, StringType(), True) for f in TICKET_FIELDS])

# Value domains of the intake form, in the form's own order.
CONTACT_TYPES = ["ATM Alert", "Phone", "Mobile App", "Branch Escalation", "Internal Portal", "Email"]
CATEGORIES = [
    "ATM Services",
    "Credit Card Operations",
    "Loan Management System",
    "Regulatory Reporting",
    "Mobile Banking",
    "Payment Processing",
    "Fraud Detection System",
    "Core Banking System",
    "Internet Banking",
    "Customer Data Management",
]
LEVELS = ["Low", "Medium", "High"]
REGULATORY_RISK = ["No", "Yes"]
PRIORITIES = ["Low", "Medium", "High", "Critical"]

# Form ranges, both ends included.
AFFECTED_CUSTOMERS_RANGE = (0, 1_000_000)
FINANCIAL_IMPACT_RANGE = (0.0, 100_000_000.0)

# Domains checked for each categorical ticket field.
FIELD_DOMAINS = {
    "contact_type": CONTACT_TYPES,
    "category": CATEGORIES,
    "impact": LEVELS,
    "urgency": LEVELS,
    "regulatory_risk": REGULATORY_RISK,
    "priority": PRIORITIES,
}

# Model and retrieval settings.
CATEGORICAL_FEATURES = ["contact_type", "category", "impact", "urgency", "regulatory_risk"]
NUMERIC_FEATURES = ["resolution_time_hours", "affected_customers", "financial_impact"]
TEXT_FEATURE = "short_description"
NUM_HASH_FEATURES = 1000
NUM_TREES = 50
MAX_DEPTH = 6
SPLIT_SEED = 42
FOREST_SEED = 42
TRAIN_PERCENT = 80
CHUNK_SIZE = 500
CHUNK_OVERLAP = 50
K_NEIGHBORS = 2
DEFAULT_ENCODER = "hashed-tokens-768"
DEFAULT_DIM = 768
STORED_ENCODER = "text-encoder-v2"
STORED_DIM = 768
