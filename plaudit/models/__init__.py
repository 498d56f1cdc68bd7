"""Language model inference over a DataFrame of prompts."""
