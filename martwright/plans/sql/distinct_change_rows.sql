-- Every distinct row of the change log once.
SELECT DISTINCT * FROM onboarding_applications
