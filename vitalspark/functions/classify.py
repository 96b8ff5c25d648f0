"""Classification rules for registry records and articles, as ordered ``when`` chains
and literal lookup maps (evaluated in the JVM, no join needed)."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalspark.functions.text import strip_ws


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lookup(mapping: dict, c, default=None) -> Column:
    """Exact lookup in a literal map; ``default`` when absent."""
    m = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    hit = F.try_element_at(m, _col(c))
    return hit if default is None else F.coalesce(hit, F.lit(default))


# Device advisory-committee specialties and the device group each belongs to.
DEVICE_SPECIALTY_GROUPS = {
    "General, Plastic Surgery": "外科与综合医疗",
    "General Hospital": "外科与综合医疗",
    "Anesthesiology": "外科与综合医疗",
    "Clinical Chemistry": "医学检验与诊断",
    "Microbiology": "医学检验与诊断",
    "Hematology": "医学检验与诊断",
    "Immunology": "医学检验与诊断",
    "Clinical Toxicology": "医学检验与诊断",
    "Orthopedic": "骨科与康复",
    "Physical Medicine": "骨科与康复",
    "Cardiovascular": "心脑血管",
    "Neurology": "心脑血管",
    "Radiology": "医学影像",
    "Dental": "口腔医疗",
    "Gastroenterology, Urology": "消化与泌尿",
    "Ophthalmic": "眼耳鼻喉",
    "Ear, Nose, Throat": "眼耳鼻喉",
    "Unknown": "其他或未知",
    "Obstetrics/Gynecology": "妇产科",
}
DEVICE_GROUP_DEFAULT = "其他或未知"

# Clinical-trial overall status codes and their registry labels.
TRIAL_STATUS_LABELS = {
    "NOT_YET_RECRUITING": "尚未招募",
    "RECRUITING": "招募中",
    "ENROLLING_BY_INVITATION": "邀请招募",
    "ACTIVE_NOT_RECRUITING": "进行中（不再招募）",
    "SUSPENDED": "已暂停",
    "TERMINATED": "已终止",
    "COMPLETED": "已完成",
    "WITHDRAWN": "已撤回",
    "UNKNOWN": "状态未知",
}
TRIAL_STATUS_DEFAULT = "状态未知"


def device_group(category) -> Column:
    """Registry device category (``specialty (code)``) -> one of ten device groups."""
    specialty = strip_ws(F.regexp_replace(_col(category), "(?U)\\s*\\([^()]+\\)\\s*$", ""))
    return lookup(DEVICE_SPECIALTY_GROUPS, specialty, DEVICE_GROUP_DEFAULT)


def drug_class(application) -> Column:
    """Application number prefix: ANDA generic, NDA new drug, BLA biologic, else other."""
    a = F.upper(F.coalesce(_col(application), F.lit("")))
    return (F.when(a.startswith("ANDA"), "获批仿制药").when(a.startswith("NDA"), "获批新药")
            .when(a.startswith("BLA"), "获批生物制品").otherwise("获批其他药品"))


def listing_class(product_type) -> Column:
    """Listing product type -> manufacturing kind; the first matching rule wins."""
    u = F.upper(F.coalesce(_col(product_type), F.lit("")))
    return (F.when(u.contains("BULK") | u.contains("INGREDIENT"), "原料药制造")
            .when(u.contains("BIOLOG") | u.contains("VACCINE") | u.contains("PLASMA"), "生物制品制造")
            .when(u.contains("OTC"), "非处方药制造")
            .when(u.contains("PRESCRIPTION"), "处方药制造")
            .otherwise("其他药品制造"))


def trial_class(phases) -> Column:
    """Array of phase codes -> the highest phase present (EARLY_PHASE1 counts as phase 1)."""
    p = F.transform(F.coalesce(_col(phases), F.array().cast("array<string>")), lambda x: F.upper(x))

    def has(v):
        return F.array_contains(p, v)

    return (F.when(has("PHASE4"), "四期临床").when(has("PHASE3"), "三期临床")
            .when(has("PHASE2"), "二期临床").when(has("PHASE1") | has("EARLY_PHASE1"), "一期临床")
            .otherwise("未分期研发"))


def device_status(decision) -> Column:
    """Device decision text -> registry status.  "not substantially equivalent" is tested first."""
    d = F.lower(F.coalesce(_col(decision), F.lit("")))
    return (F.when(d.contains("not substantially equivalent"), "未通过")
            .when(d.contains("substantially equivalent"), "有效")
            .when(d.contains("withdraw"), "已撤回")
            .when(d.contains("delete") | d.contains("rescind"), "已撤销")
            .otherwise("其他"))


def trial_status(overall) -> Column:
    return lookup(TRIAL_STATUS_LABELS, F.upper(F.coalesce(_col(overall), F.lit(""))), TRIAL_STATUS_DEFAULT)


def drug_status(marketing_status) -> Column:
    """Drug product marketing status -> registry status."""
    s = F.lower(F.coalesce(_col(marketing_status), F.lit("")))
    return (F.when(s.contains("discontinued"), "已停产").when(s.contains("tentative"), "暂定批准")
            .when(s.contains("prescription") | s.contains("over-the-counter"), "有效").otherwise("其他"))


# Article category labels per article type.
CONTENT_TYPE_LABELS = {"news": "新闻公告", "policy": "政策资讯", "knowledge": "健康知识", "application": "应用"}
CATEGORY_TO_TYPE = {v: k for k, v in CONTENT_TYPE_LABELS.items()}
# URL substrings that reveal an article type, tested in this order.
URL_TYPE_RULES = [("nhc.gov.cn", "news"), ("gov.cn", "policy"), ("chinacdc.cn", "knowledge")]


def inferred_content_type(content_type, category, url) -> Column:
    """Keep a non-blank type (trimmed); else from the category label; else from the URL; else ''."""
    t = F.coalesce(strip_ws(_col(content_type)), F.lit(""))
    from_cat = lookup(CATEGORY_TO_TYPE, F.coalesce(strip_ws(_col(category)), F.lit("")))
    u = F.coalesce(_col(url), F.lit(""))
    chain_ = F.when(t != "", t).when(from_cat.isNotNull(), from_cat)
    for needle, label in URL_TYPE_RULES:
        chain_ = chain_.when(u.contains(needle), label)
    return chain_.otherwise("")


def category_label(content_type) -> Column:
    return lookup(CONTENT_TYPE_LABELS, _col(content_type), "")
