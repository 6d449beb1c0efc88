SELECT DISTINCT ON (draft_id) * FROM commentary_drafts
