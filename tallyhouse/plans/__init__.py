"""Multi-step pipelines that turn raw input lines into a deployed model."""
